-- Each cell joined to the month before, where the two unit counts move apart.
-- uses: cell_totals
SELECT brand_id, country_id, this.sale_month,
       this.shipped - earlier.shipped AS ship_in_change,
       this.sold_on - earlier.sold_on AS sellthrough_change,
       if(ship_in_change > 0, 'stock_build', 'stock_drawdown') AS signal
FROM cell_totals AS this JOIN cell_totals AS earlier USING (brand_id, country_id)
WHERE earlier.sale_month + INTERVAL 1 MONTH = this.sale_month
  AND (ship_in_change > 0 AND sellthrough_change < 0 OR ship_in_change < 0 AND sellthrough_change > 0)
