SELECT date, sentiment, num_posts FROM {{social}}
