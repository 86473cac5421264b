SELECT one_time_customers FROM {{one_time_buyer_share}}
