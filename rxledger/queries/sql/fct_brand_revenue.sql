-- Each sale looks up its own entries and market. A percentage is cut after one spare digit, then rounded.
WITH looked_up AS (
    SELECT sale.*, brand_name, therapeutic_class, sub_class,
           (SELECT coalesce(sum(govt_rebate_amount), 0) FROM raw_rebates_govt WHERE sale_id = sale.sale_id) AS govt,
           (SELECT coalesce(sum(commercial_rebate_amount), 0) FROM raw_rebates_commercial WHERE sale_id = sale.sale_id)
               AS commercial,
           (SELECT coalesce(sum(chargeback_accrued), 0) FROM raw_chargebacks_accrual WHERE sale_id = sale.sale_id)
               AS accrued,
           (SELECT coalesce(sum(return_value), 0) FROM raw_returns WHERE sale_id = sale.sale_id) AS refunded,
           (SELECT coalesce(sum(return_units), 0) FROM raw_returns WHERE sale_id = sale.sale_id) AS sent_back,
           (SELECT sum(units_sold_to_pharmacy) FROM raw_distributor_sellthrough WHERE sale_id = sale.sale_id) AS sold_on,
           market.*
    FROM raw_sales AS sale
    LEFT JOIN brand_lookup AS brand USING (brand_id)
    LEFT JOIN LATERAL (
        SELECT coalesce(sum(total_units), 0) AS everything, coalesce(sum(total_units) FILTER (is_branded), 0) AS branded
        FROM raw_market_units AS panel
        WHERE panel.therapeutic_class = brand.therapeutic_class AND panel.sub_class = brand.sub_class
          AND panel.country_id = sale.country_id AND panel.month = sale.sale_month
    ) AS market ON true
)
SELECT sale_id, brand_id, country_id, sale_month,
       paid_units_shipped AS units_sold,
       free_sample_units_shipped AS free_sample_units,
       coalesce(sold_on, units_sold)::BIGINT AS units_sellthrough,
       gross_revenue, net_price_per_unit,
       govt AS govt_rebate_amount,
       commercial AS commercial_rebate_amount,
       accrued AS chargeback_accrued,
       refunded AS returns_on_booking_month,
       sent_back::BIGINT AS return_units,
       gross_revenue - (govt + commercial + accrued + refunded) AS net_revenue,
       govt + commercial + accrued + refunded AS total_deductions,
       brand_name, therapeutic_class, sub_class,
       everything::BIGINT AS sub_class_total_units,
       branded::BIGINT AS branded_only_total_units,
       round(units_sold::HUGEINT * 100000 // nullif(everything, 0), -1) / 1000 AS market_share_pct_sub_class,
       round(units_sold::HUGEINT * 100000 // nullif(branded, 0), -1) / 1000 AS market_share_pct_branded_only,
       round((net_revenue * 100)::HUGEINT * 100000 // nullif((gross_revenue * 100::HUGEINT)::HUGEINT, 0), -1) / 1000
           AS net_revenue_margin_pct
FROM looked_up
