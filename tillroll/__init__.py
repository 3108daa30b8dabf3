"""tillroll - retail sales analytics as Spark DataFrame plans.

Profiles, validates and cleans a raw order-system export (orders, order
lines, customers, products, categories, employees), builds a line-level sales
fact, and answers revenue, product, customer, shipping and employee questions
on top of it. Every operator is a function from DataFrames to a lazy
DataFrame; Spark plans and runs the work.
"""

__version__ = "0.1.0"
