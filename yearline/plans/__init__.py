"""The bronze, silver and gold jobs, and the warehouse that orchestrates them."""
