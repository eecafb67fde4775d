-- needs: order_detail_fact
SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS cur_date, sku_id,
       coalesce(sum(sku_num), 0)::BIGINT AS sku_num,
       coalesce(sum(split_total_amount), 0)::DECIMAL(18,2) AS split_total_amount,
       coalesce(sum(split_activity_amount), 0)::DECIMAL(18,2) AS split_activity_amount,
       coalesce(sum(split_coupon_amount), 0)::DECIMAL(18,2) AS split_coupon_amount
FROM order_detail_fact GROUP BY 1, 2
