-- Each fact row looks up what arrived in its cell and the size of its class.
-- uses: fct_brand_revenue
-- uses: market_class_totals
WITH looked_up AS (
    SELECT sale.*, total_class_units, branded_class_units,
           (SELECT coalesce(sum(chargeback_actual), 0) FROM raw_chargebacks_actual
            WHERE brand_id = sale.brand_id AND country_id = sale.country_id AND receipt_month = sale.sale_month) AS claimed,
           (SELECT coalesce(sum(return_value), 0) FROM raw_returns
            WHERE brand_id = sale.brand_id AND country_id = sale.country_id AND return_month = sale.sale_month) AS came_back
    FROM fct_brand_revenue AS sale
    LEFT JOIN (SELECT *, month AS sale_month FROM market_class_totals) USING (therapeutic_class, country_id, sale_month)
)
SELECT sale_id, brand_id, brand_name, therapeutic_class, sub_class, country_id, sale_month, gross_revenue,
       units_sold AS paid_units_shipped,
       free_sample_units AS free_sample_units_shipped,
       govt_rebate_amount AS govt_rebate,
       commercial_rebate_amount AS commercial_rebate,
       chargeback_accrued AS chargeback_accrual,
       claimed AS chargeback_cash,
       units_sellthrough AS sellthrough_units,
       returns_on_booking_month,
       came_back AS returns_on_return_month,
       sub_class_total_units AS sub_class_market_units,
       coalesce(branded_class_units, 0) AS branded_only_market_units,
       coalesce(total_class_units, 0) AS total_class_market_units,
       gross_revenue::DECIMAL(38, 2) AS s1_team_a_no_rebates,
       s1_team_a_no_rebates - govt_rebate AS s1_team_b_govt_only,
       s1_team_b_govt_only - commercial_rebate AS s1_team_c_govt_and_commercial,
       s1_team_c_govt_and_commercial - chargeback_accrual AS s1_team_d_all_deductions,
       s1_team_d_all_deductions AS s2_accrual_basis,
       s1_team_c_govt_and_commercial - claimed AS s2_cash_basis,
       units_sold AS s3_ship_in_units,
       units_sellthrough AS s3_sellthrough_units,
       s1_team_d_all_deductions - returns_on_booking_month AS s4_returns_on_booking_month,
       s1_team_d_all_deductions - came_back AS s4_returns_on_return_month,
       market_share_pct_sub_class AS s5_market_share_sub_class,
       round(units_sold::HUGEINT * 100000 // nullif(branded_class_units, 0), -1) / 1000 AS s5_market_share_branded_only,
       round(units_sold::HUGEINT * 100000 // nullif(total_class_units, 0), -1) / 1000 AS s5_market_share_total_class,
       net_revenue AS governed_net_revenue,
       units_sold AS governed_units_sold,
       market_share_pct_sub_class AS governed_market_share_pct,
       round(((list_max([gross_revenue, s1_team_b_govt_only, s1_team_c_govt_and_commercial, s2_accrual_basis])
               - list_min([gross_revenue, s1_team_b_govt_only, s1_team_c_govt_and_commercial, s2_accrual_basis]))
              * 100)::HUGEINT * 10000
             // nullif((list_min([gross_revenue, s1_team_b_govt_only, s1_team_c_govt_and_commercial, s2_accrual_basis])
                        * 100)::HUGEINT, 0), -1) / 100 AS s1_variance_pct,
       round((abs(claimed - chargeback_accrued) * 100)::HUGEINT * 10000
             // nullif((s2_accrual_basis * 100)::HUGEINT, 0), -1) / 100 AS s2_variance_pct,
       round(abs(units_sellthrough - units_sold)::HUGEINT * 10000 // nullif(units_sold, 0), -1) / 100 AS s3_variance_pct,
       round((abs(came_back - returns_on_booking_month) * 100)::HUGEINT * 10000
             // nullif((net_revenue * 100)::HUGEINT, 0), -1) / 100 AS s4_variance_pct,
       coalesce(round((100 * (
           list_max([s5_market_share_sub_class, s5_market_share_branded_only, s5_market_share_total_class])
           - list_min([s5_market_share_sub_class, s5_market_share_branded_only, s5_market_share_total_class])
       ))::HUGEINT, -1) / 100, 0) AS s5_market_share_spread_pp
FROM looked_up
