-- The KPIs as a full rebuild after all changes gives them.
SELECT * EXCLUDE (state) FROM kpi_states WHERE state = 'current'
