-- Sellers and buyers of one security on one day at one price.
-- uses: complete_trades
WITH parties AS (
    SELECT
        cusip, trade_date, price, portfolio_code, tran_type, sum(quantity)::DECIMAL(30, 4) AS face
    FROM complete_trades
    GROUP BY ALL
)
SELECT
    cusip, trade_date, price,
    seller.portfolio_code AS seller_code,
    buyer.portfolio_code AS buyer_code,
    seller.face AS sold_face,
    buyer.face AS bought_face,
    least(seller.face, buyer.face) AS crossed_face
FROM parties seller
JOIN parties buyer USING (cusip, trade_date, price)
WHERE seller.tran_type = 'SELL' AND buyer.tran_type = 'BUY' AND seller_code <> buyer_code
