"""DataFrame operators: each takes DataFrames and parameters and returns a lazy DataFrame.

- `cleaning`: normalise, filter, deduplicate, enrich, fit to the serving table, quarantine, validate;
- `listings`: hot, new, top and rising listings and top-level comments (top N per group);
- `analytics`: the serving-table questions (volume, engagement, title words, previews);
- `history`: post lifecycles, daily snapshots, listing churn, delays, staleness, word trends;
- `audits`: fetch statistics, late fetches, duplicates, coverage, landed-file audits, manifests;
- `comments`: comment selection, per-post activity, thread roots, author activity;
- `upsert`: delete, append and upsert semantics of the serving table, and load diffs;
- `sketches`: approximate distinct counts, quantiles and frequent words with error bounds.
"""
