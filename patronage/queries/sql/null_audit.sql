SELECT count(*) - count(order_date) AS null_order_dates, count(*) - count(sales) AS null_sales
FROM order_lines
