"""Writers: warehouse-table loads, staged publishing and delimited exports."""
