-- Brazil's five regions and their state codes.
SELECT region, unnest(string_split(states, ' ')) AS state
FROM (VALUES
    ('Southeast', 'SP RJ MG ES'),
    ('Northeast', 'BA PE CE RN PB AL SE PI MA'),
    ('South', 'SC RS PR'),
    ('Center-West', 'DF GO MT MS'),
    ('North', 'AM RR AP PA TO AC RO')
) regions(region, states)
