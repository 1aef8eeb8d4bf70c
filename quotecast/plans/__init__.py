"""Batch jobs on the quote tables. Each takes `(spark, input_dir)` and returns a DataFrame.

In all jobs, `id` is the original id for test quotes and the negated `row_no` for training quotes.
A quote is labelled if its cost is non-null and non-negative. A `.sql` file next to a job contains
the equivalent DuckDB query, and the tests compare their results.
"""
