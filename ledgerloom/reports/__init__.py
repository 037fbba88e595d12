"""Reports on cash flow, income, investments and transfers."""
