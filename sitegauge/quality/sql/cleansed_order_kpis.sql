-- Monthly order KPIs over one plausible row per order, with sites spelled as in the team list.
WITH known AS (
    SELECT trim(lower(nfc_normalize(site)), ' ') AS plain, min(site) AS known_site FROM site_teams GROUP BY plain
), cleansed AS (
    SELECT typed_orders.* REPLACE (known_site AS site)
    FROM typed_orders JOIN known ON plain = trim(lower(nfc_normalize(site)), ' ')
    WHERE order_id IS NOT NULL AND created_ts IS NOT NULL AND NOT coalesce(cost < 0, false)
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY completed_ts DESC NULLS LAST, amount DESC NULLS LAST, created_ts, known_site
    ) = 1
)
SELECT site, year_month,
       count(*) AS orders_count,
       count(completed_ts) AS completed_count,
       round_even(coalesce(sum(lead_days) / count(lead_days), 0) * 100, 0) / 100 AS avg_lead_days,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS cost_total,
       round_even(count(completed_ts) / count(*) * 1000, 0) / 1000 AS completion_rate
FROM cleansed
GROUP BY site, year_month
