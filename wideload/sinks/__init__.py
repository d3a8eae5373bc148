"""Writers: cell tables, full refresh, named and partitioned tables, exports."""
