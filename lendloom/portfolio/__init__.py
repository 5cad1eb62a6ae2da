"""Loan repayment analytics: contracts, arrears, roll rates and exposure."""
