"""Named queries over a sales data directory, grouped by area.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables also take an
`output` directory; rerunning with the same one overwrites or resumes from its contents. If omitted,
they use a new temporary directory that exists for the lifetime of the application.

Queries that can be expressed in SQL have a `.sql` file alongside them. It is an independent
reference implementation in DuckDB SQL, and the tests compare the two results.
"""
