-- Rows, securities and amounts at each stage from the holdings to the report.
-- uses: scoped_portfolios, open_lots, enriched_positions, holdings_report
WITH amounts (stage_no, cusip, face, worth) AS (
    SELECT 1, cusip, current_face, market_value FROM bond_holdings
    UNION ALL
    SELECT 2, cusip, current_face, market_value
    FROM bond_holdings JOIN scoped_portfolios USING (portfolio_code)
    UNION ALL SELECT 3, cusip, current_face, market_value FROM open_lots
    UNION ALL SELECT 4, cusip, current_face, market_value FROM enriched_positions
    UNION ALL SELECT DISTINCT 5, cusip, current_face, market_value FROM holdings_report
    UNION ALL SELECT 6, cusip, current_face, market_value FROM holdings_report
)
SELECT
    stage,
    place::INTEGER AS stage_no,
    count(amounts.stage_no) AS row_count,
    count(DISTINCT cusip) AS securities,
    coalesce(sum(face), 0)::DECIMAL(30, 4) AS current_face,
    coalesce(sum(worth), 0)::DECIMAL(30, 4) AS market_value
FROM unnest(['input', 'in_scope', 'open', 'positions', 'report_securities', 'report_lines'])
    WITH ORDINALITY AS s(stage, place)
LEFT JOIN amounts ON amounts.stage_no = place
GROUP BY stage, place
