"""Car sales: dealer export normalisation, price reports and a price model."""
