SELECT ticker, exchange FROM monitored_assets WHERE is_active
