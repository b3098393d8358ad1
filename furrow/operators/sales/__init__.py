"""Sales operators: parsing raw records into typed sales, pricing, revenue and audits."""
