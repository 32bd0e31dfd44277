-- How long sales calls stay in each open stage before their next change.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category = 'PE' AND trim(call_ref_no) <> ''),
changes AS (SELECT *, lead(changed_on_date) OVER (
    PARTITION BY company_id, country_code, call_ref_no ORDER BY change_no) AS until
  FROM (SELECT DISTINCT * FROM call_status_history)),
stays AS (
  SELECT c.company_id, c.country_code, c.organogram_level_code, h.call_status,
    (epoch_us(until) - epoch_us(changed_on_date)) / 86400000000 AS days
  FROM calls c JOIN changes h ON h.company_id = c.company_id AND h.country_code = c.country_code
    AND h.call_ref_no = c.call_ref_no
  WHERE h.call_status IN ('O', 'A', 'I', 'QG', 'QS') AND (until IS NULL OR until >= changed_on_date)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id, country_code, organogram_level_code, call_status
      ORDER BY days NULLS LAST) AS place,
    count(days) OVER (PARTITION BY company_id, country_code, organogram_level_code, call_status) AS n
  FROM stays)
SELECT company_id, country_code, organogram_level_code, call_status, count(days) AS stays,
  median(days) AS median_days, min(days) FILTER (10 * place >= 9 * n) AS p90_days,
  count(*) - count(days) AS waiting
FROM ranked GROUP BY ALL
