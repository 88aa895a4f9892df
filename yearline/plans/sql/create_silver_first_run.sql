SELECT * FROM latest_conformed
