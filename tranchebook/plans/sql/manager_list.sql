-- The managers of all identified attribute rows, numbered by name.
SELECT manager, row_number() OVER (ORDER BY manager) AS line_no
FROM (
    SELECT DISTINCT coalesce(manager, 'Unknown') AS manager
    FROM bond_attributes
    WHERE attribute_cusip IS NOT NULL
)
