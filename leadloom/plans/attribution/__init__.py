"""Attribution of leads to campaigns and channels."""
