"""DuckDB SQL equivalent of the discount-margin regression, the only model with a closed-form solution."""

DISCOUNT_MARGIN_REGRESSION = """
    SELECT category, sub_category, count(*) AS line_count,
           CASE WHEN count(DISTINCT discount) > 1 THEN regr_slope(margin, discount) END AS slope,
           CASE WHEN count(DISTINCT discount) > 1 THEN regr_intercept(margin, discount) END AS intercept,
           CASE WHEN count(DISTINCT discount) > 1 AND count(DISTINCT margin) > 1 THEN corr(margin, discount) ^ 2 END
               AS r_squared
    FROM (SELECT *, 100 * ((profit * 10000)::BIGINT / (sales_amount * 10000)::BIGINT) AS margin
          FROM wh_order_items JOIN wh_products USING (product_id) WHERE sales_amount > 0 AND discount BETWEEN 0 AND 1)
    GROUP BY category, sub_category"""
