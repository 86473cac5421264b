FROM {{revenue_buckets}} WHERE revenue_bucket = 1
