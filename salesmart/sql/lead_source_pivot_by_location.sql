-- Leads per location with a map from lead source (NULL and blank under 'ZZZ')
-- to its count, and the total.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category = 'PE' AND call_status IN ('O', 'A', 'I', 'QG') AND equipment_id IS NOT NULL),
cats AS (SELECT DISTINCT company_id, country_code, category_code_value AS v
         FROM category_type_link WHERE link_type = 'EC'),
types AS (SELECT DISTINCT company_id, country_code, type_code_value AS v
          FROM category_type_link WHERE link_type = 'EC'),
rows_ AS (
  SELECT c.*, coalesce(e.equipment_type, 'ZZZ') AS eq_type
  FROM calls c
  LEFT JOIN equipment e
    ON e.equipment_id = c.equipment_id
   AND coalesce(e.equipment_category, '') IN
       (SELECT v FROM cats WHERE cats.company_id = c.company_id AND cats.country_code = c.country_code)
   AND coalesce(e.equipment_type, '') IN
       (SELECT v FROM types WHERE types.company_id = c.company_id AND types.country_code = c.country_code)
),
per AS (
  SELECT company_id, country_code, company_location_code AS group_value,
    CASE WHEN udf_char_4 IS NULL OR udf_char_4 = '' THEN 'ZZZ' ELSE udf_char_4 END AS s, count(*) AS n
  FROM rows_ GROUP BY ALL
)
SELECT company_id, country_code, group_value, coalesce(group_value, 'ZZZ') AS summary_name,
  map_from_entries(list((s, n) ORDER BY s)) AS by_source, CAST(sum(n) AS BIGINT) AS total
FROM per GROUP BY company_id, country_code, group_value
