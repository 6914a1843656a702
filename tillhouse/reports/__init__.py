"""Finance, marketing and operations reports that supplement the six marts."""
