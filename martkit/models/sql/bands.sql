-- Each scale's labels with their lower limits.
FROM (VALUES
    ('customer', 'High Value', 1000), ('customer', 'Medium Value', 500),
    ('sales', 'Best Seller', 100), ('sales', 'Popular', 50), ('sales', 'Moderate Sales', 10),
    ('rating', 'Excellent', 4.5), ('rating', 'Very Good', 4), ('rating', 'Good', 3),
    ('rating', 'Fair', 2), ('rating', 'Poor', 1),
    ('tier', 'Top Tier', 50000), ('tier', 'High Volume', 20000), ('tier', 'Medium Volume', 5000),
    ('delivery', 'Excellent', 95), ('delivery', 'Good', 85), ('delivery', 'Fair', 70)
) bands(scale, label, lower_limit)
