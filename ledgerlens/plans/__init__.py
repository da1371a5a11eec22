"""The reports and jobs, built as DataFrame plans that Catalyst optimises."""
