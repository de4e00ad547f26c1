SELECT date, post_text, post_sentiment FROM {{scored}}
