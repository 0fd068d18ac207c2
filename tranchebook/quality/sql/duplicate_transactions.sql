-- Transactions that repeat an earlier one in every column.
SELECT
    source_order,
    min(source_order) OVER copies AS first_source_order,
    row_number() OVER copies AS copy_no,
    portfolio_code, cusip, tran_type, quantity
FROM bond_transactions
WINDOW copies AS (
    PARTITION BY
        portfolio_code, cusip, tran_type, security_description,
        trade_date, settle_date, maturity_date, quantity, cost_proceeds,
        if(isnan(coupon_rate), NULL, coupon_rate), if(isnan(price), NULL, price)
    ORDER BY source_order
)
QUALIFY copy_no > 1
