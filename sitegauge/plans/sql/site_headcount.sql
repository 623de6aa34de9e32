-- Staff rows per site.
SELECT * FROM headcounts
