SELECT * FROM published_summary
