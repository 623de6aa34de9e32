"""The reporting pipeline and its components: the KPI mart, exports and chart data."""
