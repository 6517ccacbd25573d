"""Business analyses of customers, sales, delivery and geography."""
