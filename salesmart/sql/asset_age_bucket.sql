-- Age in calendar days since last check (or installation) and ageing bucket
-- of every distinct installed machine, at 2026-06-30 12:00.
WITH a AS (SELECT DISTINCT * FROM asset_master WHERE installation_date IS NOT NULL),
d AS (
  SELECT company_id, country_code, asset_id, coalesce(lastcheck_date, installation_date) AS ref_date,
    CAST(date_diff('day', CAST(coalesce(lastcheck_date, installation_date) AS DATE), DATE '2026-06-30') AS INTEGER) AS age_days
  FROM a
)
SELECT company_id, country_code, asset_id, ref_date, age_days,
  CASE WHEN age_days <= 90 THEN 'Three Mo' WHEN age_days <= 180 THEN 'Six Mo' WHEN age_days <= 365 THEN 'One Yr'
       WHEN age_days <= 730 THEN 'One+ Yr' WHEN age_days <= 1095 THEN 'Two+ Yr' ELSE 'Three+ Yr' END AS ageing_period,
  CASE WHEN age_days <= 90 THEN 1 WHEN age_days <= 180 THEN 2 WHEN age_days <= 365 THEN 3
       WHEN age_days <= 730 THEN 4 WHEN age_days <= 1095 THEN 5 ELSE 6 END AS bucket_rank
FROM d
