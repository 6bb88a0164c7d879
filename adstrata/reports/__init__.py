"""Read-only reports on advertisers, audiences and user journeys."""
