"""Request planning: which result pages to fetch, and which requests are still pending."""
