SELECT *, linhas = 0 AS fails FROM {{store_snapshots}}
