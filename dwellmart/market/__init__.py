"""Market reports on rents, supply and individual listings."""
