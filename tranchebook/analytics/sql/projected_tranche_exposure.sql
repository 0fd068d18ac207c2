-- Expected value per portfolio and tranche, applying the migration matrix step by step.
-- uses: enriched_positions, rating_migration_matrix
WITH RECURSIVE projected (portfolio_name, step_no, tranche_rating, expected_value) AS (
    SELECT portfolio_name, 0, coalesce(tranche_rating, 'NR'), sum(market_value)::DOUBLE
    FROM enriched_positions
    WHERE market_value > 0
    GROUP BY ALL
    UNION ALL
    SELECT
        portfolio_name,
        step_no + 1,
        coalesce(to_tranche, tranche_rating),
        sum(expected_value * coalesce(probability, 1))
    FROM projected
    LEFT JOIN rating_migration_matrix ON from_tranche = tranche_rating
    WHERE step_no < 12
    GROUP BY ALL
)
SELECT * FROM projected
