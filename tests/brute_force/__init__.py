"""Row-by-row Python reference implementations of the queries that SQL cannot express, independent of the library."""
