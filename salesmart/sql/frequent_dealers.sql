-- Dealers carrying at least 1 % of their tenant's distinct call rows, with
-- their exact call count and share.
WITH d AS (SELECT DISTINCT * FROM call_register),
n AS (SELECT company_id, country_code, count(*) AS n FROM d GROUP BY ALL),
c AS (SELECT company_id, country_code, organogram_level_code AS dealer, count(*) AS c
      FROM d WHERE organogram_level_code IS NOT NULL GROUP BY ALL)
SELECT c.company_id, c.country_code, c.dealer, CAST(c.c AS DOUBLE) AS est_calls, c.c / n.n AS share
FROM c JOIN n USING (company_id, country_code)
WHERE c.c >= 0.01 * n.n
