-- The stream must end with the same table as one batch over the whole feed.
${latest_transactions}
