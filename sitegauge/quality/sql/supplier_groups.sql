-- Each supplier id with all ids that chains of shared names reach.
WITH RECURSIVE names AS (
    SELECT DISTINCT supplier_id,
           nullif(regexp_replace(trim(lower(nfc_normalize(name)), ' '), ' +', ' ', 'g'), '') AS plain
    FROM supplier_list WHERE supplier_id IS NOT NULL
), reach AS (
    SELECT supplier_id, supplier_id AS reached FROM names
    UNION
    SELECT reach.supplier_id, there.supplier_id
    FROM reach JOIN names here ON here.supplier_id = reached JOIN names there ON there.plain = here.plain
)
SELECT supplier_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY supplier_id
