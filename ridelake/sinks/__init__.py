"""Writers: single-file reports, partitioned tables, text lines, JDBC tables."""
