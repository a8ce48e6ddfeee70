"""Non-ERP data feeds: exchange rates, the budget spreadsheet and subsidiary invoices."""
