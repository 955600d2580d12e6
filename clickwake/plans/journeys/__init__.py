"""Customer journey analytics: visits, searches, orders and page views."""
