"""Data sinks: file exports, Excel workbooks and incrementally updated tables."""
