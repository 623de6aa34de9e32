"""Drill-down reports for the monthly KPIs: periods, costs, backlog, lead times and production."""
