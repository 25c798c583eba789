"""Analytics on a panel: a DataFrame with one row per bank (``cert``) and quarter-end date (``callymd``)."""
