"""Entity resolution: match portal users to ERP customers and link related ERP customer records."""
