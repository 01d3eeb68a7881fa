"""Vehicle insurance claim prediction. The claim amount is zero in about 99% of records."""
