"""DataFrame-to-DataFrame operators: catalog, directory, provisioning, baskets, KPIs, the store fold, warehouse."""
