"""Daily jobs that resolve a request, curate its segment and publish it."""
