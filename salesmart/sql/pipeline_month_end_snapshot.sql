-- Open sales calls and their quoted value, looked up anew at the end of every month.
WITH ends AS (SELECT unnest(generate_series(
    (SELECT date_trunc('month', min(changed_on_date)) FROM call_status_history),
    TIMESTAMP '2026-05-01', INTERVAL 1 MONTH)) AS month),
calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category = 'PE' AND trim(call_ref_no) <> ''),
standing AS (
  SELECT month, h.company_id, h.country_code, h.call_ref_no,
    arg_max({'status': h.call_status}, h.change_no).status AS status
  FROM ends JOIN call_status_history h ON h.changed_on_date < month + INTERVAL 1 MONTH
  GROUP BY ALL)
SELECT c.company_id, c.country_code, c.company_location_code, strftime(month, '%Y-%m') AS month,
  CASE WHEN status IN ('O', 'A', 'QG', 'I') THEN 'Not Progressed' ELSE 'Quoted' END AS stage,
  count(*) AS calls, CAST(sum(coalesce(proforma_net_amount, 0)) AS DECIMAL(24, 4)) AS amount
FROM calls c JOIN standing s ON s.company_id = c.company_id AND s.country_code = c.country_code
  AND s.call_ref_no = c.call_ref_no
WHERE status NOT IN ('CO', 'WC', 'OD', 'CC')
GROUP BY ALL
