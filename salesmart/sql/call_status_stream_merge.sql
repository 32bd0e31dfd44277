-- The call table with the status of each call's highest change.
WITH latest AS (
  SELECT company_id, country_code, call_ref_no, max(change_no) AS change_no
  FROM call_status_history GROUP BY ALL),
changes AS (SELECT DISTINCT h.* FROM call_status_history h JOIN latest USING (company_id, country_code, call_ref_no, change_no))
SELECT DISTINCT c.* REPLACE (
    CASE WHEN h.change_no IS NULL THEN c.call_status ELSE h.call_status END AS call_status,
    CASE WHEN h.change_no IS NULL THEN c.won_lost_indicator ELSE h.won_lost_indicator END AS won_lost_indicator),
  h.changed_on_date AS status_changed_on
FROM call_register c LEFT JOIN changes h
  ON h.company_id = c.company_id AND h.country_code = c.country_code AND h.call_ref_no = c.call_ref_no
WHERE trim(c.company_id) <> '' AND trim(c.country_code) <> '' AND trim(c.call_ref_no) <> ''
