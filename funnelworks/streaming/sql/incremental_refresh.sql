FROM ${daily_refresh}
