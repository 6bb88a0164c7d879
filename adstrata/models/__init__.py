"""Statistical models and graph analyses of ad traffic."""
