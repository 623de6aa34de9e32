-- Every site text in use, and the best known site for it.
WITH used AS (
    SELECT site, trim(lower(nfc_normalize(site)), ' ') AS plain,
           count(*) FILTER (origin = 1) AS order_rows,
           count(*) FILTER (origin = 2) AS lot_rows,
           count(*) FILTER (origin = 3) AS staff_rows
    FROM (SELECT site, 1 AS origin FROM work_orders
          UNION ALL SELECT site, 2 FROM production_lots
          UNION ALL SELECT site, 3 FROM staff)
    WHERE site IS NOT NULL
    GROUP BY site
), known AS (
    SELECT DISTINCT site AS known_site, trim(lower(nfc_normalize(site)), ' ') AS other FROM site_teams
), graded AS (
    -- The built-in edit distance counts bytes, so each place of a single edit is tried instead.
    SELECT site, known_site,
           CASE WHEN site = known_site THEN 1
                WHEN plain = other THEN 2
                WHEN list_bool_or([
                    plain[:n] = other[:n]
                    AND (plain[n + 2:] = other[n + 2:]
                         OR plain[n + 1:] = other[n + 2:]
                         OR plain[n + 2:] = other[n + 1:])
                    FOR n IN range(length(plain) + 1)
                ]) THEN 3 END AS grade
    FROM used JOIN known ON length(other) BETWEEN length(plain) - 1 AND length(plain) + 1
), best AS (
    SELECT * FROM graded WHERE grade IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY grade, known_site) = 1
)
SELECT site, order_rows, lot_rows, staff_rows,
       coalesce(['exact', 'spelling', 'near'][grade], 'unknown') AS match_kind, known_site
FROM used LEFT JOIN best USING (site)
