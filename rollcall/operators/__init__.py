"""DataFrame-to-DataFrame operators: cleaning, payroll, ratings and reports."""
