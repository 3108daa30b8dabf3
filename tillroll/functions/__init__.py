"""Column expressions shared by the jobs: exact money, percentages, dates and
shipment statuses. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""
