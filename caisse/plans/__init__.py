"""Reports and jobs, each a function of ``(spark, tables_dir)``.

collection_reports  revenue reports over the sales and customers collections
documents           joins, lookups, orphans, duplicates, quality, counts, previews
batch_clean         the validated batch job over landed CSV lines
batch_raw           the collection batch job, staging, export, full refresh
loading             seed files: contents, schema, loading, unique-email load
serving             stored reports, the serving chain, dashboard, status, JSON
approximate         approximate distinct buyers and heavy-hitter products
periods             reports by sale month and late arrivals
normalized          reports with spelling variants of names folded together
"""
