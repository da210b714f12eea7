"""The jobs: warehouse, marts, questions, analyses, profiles, approximate
answers, models, checks, the keyed product table and the whole job.  Modules
ending in ``_sql`` hold DuckDB reference SQL used to test the Spark jobs."""
