"""Writers: CSV line rendering, named files, tables and logs, workbooks."""
