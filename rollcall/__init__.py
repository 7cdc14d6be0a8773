"""rollcall: staff attendance registers to payroll-ready analytics on Spark.

The package turns raw monthly attendance sheets into one typed employee-month
master table (pay deductions, attendance rates, punctuality flags, ratings) and
answers the HR reporting questions over it. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
